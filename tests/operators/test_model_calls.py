import time
from pathlib import Path

import pytest

from tabulith.operators.model_calls import ModelService, attach_lookup_text, call_model
from tests.comparing import assert_rows


def make_logging_client(log_path: Path, down_after: int | None = None):
    """Return a factory for a fake client that scores texts by length and logs every call to a file.

    If `down_after` is set, new connections fail once that many calls have been logged.
    """
    log_path.touch()

    def connect():
        if down_after and len(log_path.read_text().splitlines()) >= down_after:
            raise ConnectionError("the service is down")

        def predict(text, scale=1):
            with log_path.open("a") as log_file:
                log_file.write(f"{time.time()} {text}\n")
            return {"unfit": "no number"}.get(text) or scale / len(text)

        return predict

    return connect


def test_call_model_deduplicates_requests_and_records_errors_per_row(frame, tmp_path):
    service = ModelService(
        make_logging_client(tmp_path / "calls"), "double", calls_per_minute=None
    )
    df = frame("text string", ("ab",), ("ab",), ("",), ("unfit",), (None,))
    for _ in range(2):
        responses = call_model(
            df, "text", service, str(tmp_path / "store"), {"scale": 4}
        ).collect()
        actual = [
            (row.text, row.status, row.answer, row.error is not None)
            for row in responses
        ]
        expected_failures = [("", "error", None, True), ("unfit", "error", None, True)]
        assert_rows(actual, [("ab", "ok", 2.0, False)] * 2 + expected_failures)
    assert len((tmp_path / "calls").read_text().splitlines()) == 3


def test_interrupted_job_resumes_without_repeating_calls(frame, tmp_path):
    df = frame("text string", *[("x" * size,) for size in range(1, 31)])
    store_path = str(tmp_path / "store")
    settings = {
        "answer_type": "double",
        "calls_per_minute": None,
        "workers": 1,
        "calls_per_commit": 10,
    }
    with pytest.raises(Exception, match="the service is down"):
        call_model(
            df,
            "text",
            ModelService(
                make_logging_client(tmp_path / "calls", down_after=1), **settings
            ),
            store_path,
        )
    assert 0 < len((tmp_path / "calls").read_text().splitlines()) < 30
    resumed_df = call_model(
        df,
        "text",
        ModelService(make_logging_client(tmp_path / "calls"), **settings),
        store_path,
    )
    assert_rows(resumed_df.select("answer"), [(1 / size,) for size in range(1, 31)])
    assert len((tmp_path / "calls").read_text().splitlines()) == 30


def test_rate_limit_is_shared_across_workers(frame, tmp_path):
    service = ModelService(
        make_logging_client(tmp_path / "calls"),
        "double",
        calls_per_minute=1200,
        workers=4,
    )
    call_model(
        frame("text string", *[(str(n),) for n in range(60)]),
        "text",
        service,
        str(tmp_path / "store"),
    )
    timestamps = [
        float(line.split()[0]) for line in (tmp_path / "calls").read_text().splitlines()
    ]
    assert len(timestamps) == 60
    assert (
        max(
            sum(start <= ts < start + 0.95 for ts in timestamps) for start in timestamps
        )
        <= 20 + service.workers
    )


def test_attach_lookup_text_rejects_oversized_lookup(frame):
    lookup_df = frame("code int, name string", (10, "ten"), (9, "nine"))
    assert_rows(
        attach_lookup_text(frame("id int", (1,)), lookup_df, "code", "name", "dict"),
        [(1, "9:nine,10:ten,")],
    )
    with pytest.raises(ValueError, match="14 bytes"):
        attach_lookup_text(
            frame("id int"), lookup_df, "code", "name", "dict", max_bytes=10
        )
