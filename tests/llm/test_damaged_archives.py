"""Damaged payloads are noticed. The archive is made up, and damaged on purpose, for the test."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from assetpulse.llm import archives


def test_a_damaged_payload_is_not_reported_as_whole(spark, tmp_path):
    def write(name, payload):
        head = ("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Length: 5\r\n"
                f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'whole').hexdigest()}\r\nContent-Length: 5\r\n\r\n")
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.gz").write_bytes(gzip.compress(head.encode() + payload + b"\r\n\r\n"))
        return archives.read_warc(spark, str(tmp_path / name))

    assert write("good", b"whole").first()["payload_bytes"] == 5
    with pytest.raises(Exception, match="damaged payload"):
        write("bad", b"whale").collect()
