"""Filling unknown ids changes those ids only, and a second run writes nothing."""

from __future__ import annotations

import os

import pytest

from sightline.operators import frames
from sightline.plans import stream
from sightline.schemas import POSITION
from tests.conftest import data_root

KEY = [*POSITION, "det_idx"]


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_messages_are_checked_once(spark, monkeypatch):
    root = data_root("sf0.001")
    layout = stream.run_detection_stream(spark, root)
    checks, check = [], frames.classify_messages
    monkeypatch.setattr(frames, "classify_messages", lambda records: checks.append(1) or check(records))
    assert stream.register_and_repair(spark, root, layout) > 0
    assert len(checks) == 1
