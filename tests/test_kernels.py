"""NumPy kernels against brute-force versions on small made-up inputs."""

import struct

import numpy as np
from imageframe.sources import containers


def test_bundle_index_and_record_parsing():
    meta = b'{"source":"a.jpg"}'
    header = struct.pack(">iiiiii", 1, 1, 4, 3, 3, len(meta)) + meta
    image = b"\xff\xd8\xff" + b"x" * 10
    record = struct.pack(">iii", len(header), len(image), 1) + header + image
    index = struct.pack(">Iqqi", containers.BUNDLE_SIGNATURE, 0, 0, 3) + b"abc" + struct.pack(">q", len(record))
    assert containers.index_offsets(index).tolist() == [len(record)]
    rec = containers._parse_record(record)
    assert rec["format"] == "JPEG" and rec["color_space"] == "RGB" and (rec["width"], rec["height"]) == (4, 3)
    assert rec["meta_json"] == meta.decode() and rec["content"] == image and rec["error"] is None
    assert containers._parse_record(record[:-1])["error"] is not None
