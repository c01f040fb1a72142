"""The library never removes files: no deletes, no overwrite-mode file writes, no local checkpoints."""

import pathlib
import re

import marquee

FORBIDDEN = [
    r"shutil\.rmtree", r"os\.remove", r"os\.unlink", r"\.unlink\(", r"\.delete\(", r"os\.rmdir",
    r"localCheckpoint", r'mode\("overwrite"\)\.(parquet|csv|json|text|save)',
]


def test_library_removes_nothing():
    root = pathlib.Path(marquee.__file__).parent
    found = []
    for path in root.rglob("*.py"):
        text = path.read_text()
        for pattern in FORBIDDEN:
            if re.search(pattern, text):
                found.append((path.name, pattern))
    assert not found
