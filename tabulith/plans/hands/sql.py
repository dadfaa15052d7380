"""DuckDB reference SQL for the keypoint slots. DuckDB arrays are 1-indexed."""

KEYPOINT_SLOTS = """
WITH joints AS (
    SELECT unnest(names) AS joint, generate_subscripts(names, 1) - 1 AS slot
    FROM (SELECT ['wrist', NULL, 'thumb_base', 'thumb_mp', 'thumb_tip', 'index_base', NULL, 'index_mp', 'index_tip',
        'middle_base', NULL, 'middle_mp', 'middle_tip', 'ring_base', NULL, 'ring_mp', 'ring_tip',
        'pinkie_base', NULL, 'pinkie_mp', 'pinkie_tip'] AS names)
), annotated AS (
    SELECT task_id, task_data.img[instr(task_data.img, '-') + 1:] AS image_name,
        generate_subscripts(annotations, 1) - 1 AS annotation_no, unnest(annotations) AS annotation
    FROM hand_tasks
), latest AS (
    SELECT task_id, annotation_no, point.value.keypointlabels[1] AS label, arg_max(point.value, position) AS value
    FROM (SELECT *, generate_subscripts(annotation.result, 1) AS position, unnest(annotation.result) AS point
        FROM annotated)
    WHERE isfinite(point.value.x) AND isfinite(point.value.y) GROUP BY ALL)
SELECT a.task_id, a.annotation_no, slot, image_name, coalesce(l.value.x, -1) AS lx, coalesce(l.value.y, -1) AS ly,
    coalesce(r.value.x, -1) AS rx, coalesce(r.value.y, -1) AS ry
FROM annotated AS a JOIN joints ON true
LEFT JOIN latest AS l ON l.task_id = a.task_id AND l.annotation_no = a.annotation_no AND l.label = 'L_' || joint
LEFT JOIN latest AS r ON r.task_id = a.task_id AND r.annotation_no = a.annotation_no AND r.label = 'R_' || joint"""
