"""Tests for image parsing. The corrupt images are synthetic."""

from __future__ import annotations

import pytest

from shelfpress.plans.images import image_audit
from shelfpress.plans.publish_steps import image_scan


@pytest.mark.parametrize("job", [image_audit])
def test_audit_handles_corrupt_images(job, result_of):
    audits = {row["url"]: tuple(row.values())[2:] for row in result_of(job)}
    assert audits["a.png"] == ("png", 3, 2, True, True)
    assert audits["b.png"] == ("png", 3, 2, True, False)
    assert audits["cut.png"] == ("png", None, None, False, True)
    assert audits["late-frame.jpg"] == ("jpeg", 32, 16, False, True)
    assert audits["cut.jpg"] == ("jpeg", None, None, False, False)
    assert audits["empty.png"] == ("other", None, None, False, False)
    sizes = {row["url"]: row["n_bytes"] for row in result_of(image_scan)}
    assert sorted((row["url"], row["n_bytes"]) for row in result_of(job)) == sorted(
        sizes.items()
    )


def test_finds_jpeg_frame_header_after_many_segments(spark, crawl):
    comment_segments = bytes.fromhex("FFFFFE0004FFC0FFD0") * 5000
    frame_header = bytes.fromhex("FFC2000B0800100020")
    crawl.image("late.jpg", bytes.fromhex("FFD8") + comment_segments + frame_header)
    assert image_audit(spark, crawl.write()).select("width", "height").collect() == [
        (32, 16)
    ]
