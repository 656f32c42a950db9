import pytest


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    """Lower the size limits so that even a tiny corpus spans many slices, blocks and buckets."""
    monkeypatch.setattr("arealis.llm.kernels.text.SLICE_BYTES", 16_000)
    monkeypatch.setattr("arealis.llm.exchange.BLOCK_BYTES", 60_000)
    monkeypatch.setattr("arealis.llm.exchange.LUGGAGE_PACKET_BYTES", 20_000)
    monkeypatch.setattr("arealis.llm.exchange.BUCKET_RECORDS", 10_000)
