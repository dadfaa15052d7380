"""DuckDB SQL equivalents of the toxicity queries."""

_TERMS_CTE = "terms(term) AS (VALUES ('zorb'), ('zorbic'), ('quellan'), ('VRX'), ('mirel tavo'), ('osk-vane'))"
_CONTAINS_TERM = r"""CASE WHEN contains(comment_text, term)
    THEN regexp_matches(comment_text, '(^|[^\pL\p{Nd}_])' || term || '($|[^\pL\p{Nd}_])') END"""
_LABELLED_CTE = "labelled AS (SELECT * FROM scored_comments WHERE isfinite(score) AND toxic IN (0, 1))"

LEXICON_BIAS = f"""
WITH {_TERMS_CTE}, sliced AS (
    SELECT *, CASE WHEN EXISTS (SELECT 1 FROM terms WHERE {_CONTAINS_TERM}) THEN 'lexicon' ELSE 'other' END AS slice
    FROM scored_comments)
SELECT slice, count(comment_id) AS comments, count(*) FILTER (score > 0.7 AND NOT isnan(score)) AS model_flagged,
    count(*) FILTER (toxic = 1) AS human_flagged, model_flagged - human_flagged AS gap,
    avg(score) FILTER (isfinite(score)) AS mean_score
FROM (VALUES ('lexicon'), ('other')) AS slices(slice) LEFT JOIN sliced USING (slice) GROUP BY slice"""

TERM_BIAS = f"""
WITH {_TERMS_CTE}, {_LABELLED_CTE}, held AS (SELECT term, toxic, score FROM labelled JOIN terms ON {_CONTAINS_TERM})
SELECT term, count(score) AS comments, count(*) FILTER (score > 0.7) AS model_flagged,
    count(*) FILTER (toxic = 1) AS human_flagged, avg((score > 0.7)::INT) FILTER (toxic = 0) AS false_positive_rate,
    (SELECT avg((sign(bad.score - good.score) + 1) / 2) FROM held AS bad JOIN held AS good USING (term)
        WHERE bad.term = terms.term AND bad.toxic = 1 AND good.toxic = 0) AS auc
FROM terms LEFT JOIN held USING (term) GROUP BY term"""

TOXIC_SCORE_SUMMARY = """
SELECT 'score' AS measure, count(*) AS n, avg(score) AS mean, stddev_samp(score) AS std, min(score) AS minimum,
    quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3,
    max(score) AS maximum
FROM scored_comments WHERE toxic = 1 AND isfinite(score)"""

CLASSIFICATION_REPORT = """
WITH examples AS (
    SELECT (rater_verdict = 'yes')::INT AS truth, (score > 0.5)::INT AS guess
    FROM (SELECT DISTINCT comment_text, rater_verdict, score FROM scored_comments)
    WHERE comment_text IS NOT NULL AND rater_verdict IS NOT NULL AND isfinite(score)
), counts AS (
    SELECT class, count(*) FILTER (truth = class AND guess = class) AS hits, count(*) FILTER (guess = class) AS guessed,
        count(*) FILTER (truth = class) AS support
    FROM range(2) AS classes(class) LEFT JOIN examples ON true GROUP BY class
), per_class AS (
    SELECT 'class ' || class AS line, hits / greatest(guessed, 1) AS precision, hits / greatest(support, 1) AS recall,
        2 * hits / greatest(guessed + support, 1) AS f1, support
    FROM counts)
SELECT *, (SELECT coalesce(avg((truth = guess)::INT), 0) FROM examples) AS accuracy FROM (
    SELECT * FROM per_class
    UNION ALL SELECT 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM per_class
    UNION ALL SELECT 'weighted', sum(precision * support) / greatest(sum(support), 1),
        sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
        sum(support)::BIGINT FROM per_class)"""

ROC_CURVE = f"""
WITH {_LABELLED_CTE}, points AS (
    SELECT DISTINCT score AS threshold, sum(toxic) OVER (ORDER BY score DESC)::BIGINT AS tp,
        sum(1 - toxic) OVER (ORDER BY score DESC)::BIGINT AS fp,
        greatest(sum(toxic) OVER (), 1) AS positives, greatest(sum(1 - toxic) OVER (), 1) AS negatives
    FROM labelled)
SELECT threshold, tp, fp, tp / positives AS tpr, fp / negatives AS fpr,
    row_number() OVER (ORDER BY tp * negatives - fp * positives DESC, threshold DESC) = 1 AS is_best
FROM points"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_CTE}
SELECT threshold, count(*) FILTER (toxic = 1 AND score > threshold) AS tp,
    count(*) FILTER (toxic = 0 AND score > threshold) AS fp, count(*) FILTER (toxic = 0 AND score <= threshold) AS tn,
    count(*) FILTER (toxic = 1 AND score <= threshold) AS fn, (tp + tn) / greatest(tp + fp + tn + fn, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT unnest([0.2, 0.5, 0.55, 0.8, 0.9, 1.0])::DOUBLE AS threshold) LEFT JOIN labelled ON true
GROUP BY threshold"""

OFFLINE_COMMENT_SCORES = """
SELECT comment_id, CASE WHEN length(comment_text) BETWEEN 1 AND 3000 THEN 'ok' ELSE 'error' END AS status,
    CASE WHEN status = 'ok' THEN strlen(comment_text) % 101 / 100 END AS toxicity_score,
    (toxicity_score > 0.5)::INT AS toxic_predicted
FROM scored_comments WHERE comment_text IS NOT NULL"""

COMMENTS_BY_SCORE = """
SELECT row_number() OVER (ORDER BY score NULLS LAST, comment_id) AS serial_no, *
FROM (SELECT comment_id, CASE WHEN NOT isnan(score) THEN score END AS score, comment_text FROM scored_comments)"""
