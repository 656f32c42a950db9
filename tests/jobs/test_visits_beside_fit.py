"""Test that traffic aggregation runs concurrently with fitting the segmentation model."""

from threading import Event

import pytest

from arealis.plans.segments import jobs, model


@pytest.mark.parametrize(
    "job, fit",
    [("sector_targeting", "fixed_segments"), ("view_segment_mix", "segments_from")],
)
def test_traffic_aggregation_runs_concurrently_with_model_fit(
    small, monkeypatch, job, fit
):
    traffic_started = Event()

    def wait_for_traffic(*_):
        raise InterruptedError(
            "side by side" if traffic_started.wait(20) else "one after the other"
        )

    for step in ("facts_from", "crosswalk_from", "sector_weights"):
        monkeypatch.setattr(jobs, step, lambda _: (None, None))
    monkeypatch.setattr(
        jobs, "with_location_ids", lambda report, _: traffic_started.set() or report
    )
    monkeypatch.setattr(model, fit, wait_for_traffic)
    with pytest.raises(InterruptedError, match="side by side"):
        small.run(job)
