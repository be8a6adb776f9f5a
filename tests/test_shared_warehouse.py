"""Streams and uploads that share a warehouse, document parsing, pulls and the forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from possum.sources import api
from tests import rows


def test_pull_asks_for_the_service_parameters_and_hides_long_secrets():
    asked = []

    def transport(request):
        asked.append(request.params)
        # A made-up key that lies across the 500th character of a long error.
        return 500, "x" * 495 + "made-up-location-key" + "y" * 50

    reader = api._PullReader(
        {"stores": '[["A", "Main"]]', "base_url": "https://pos.example.invalid", "end_date": "2026-03-31"},
        transport, lambda code: ("made-up-location-key", "made-up-integrator-key"),
    )
    found = [row for part in reader.partitions() for row in reader.read(part)]
    assert all("made-up" not in str(row) for row in found)
    assert all(p["startDate"] == "2026-03-01" and p["endDate"] == "2026-03-31" and p["format"] for p in asked)
