"""Synthetic delivery files for a single unit, and a helper to write them to disk."""

from __future__ import annotations

import os
from pathlib import Path

HEADER = "timestamp\tvalue\r\n"
SINGLE_UNIT_FILES = {
    "400E_Temp1.csv": f"{HEADER}2024-03-31 02:09:58\t30\r\n2024-03-31 02:10:58\t31\r\n",
    "400E_Temp2.csv": "value\tnote\ttimestamp\n30.5\tok\t2024-03-31T02:10:01\n",
    "400E_PH1.csv": f"\N{BYTE ORDER MARK}{HEADER}"
    "2024-03-31 02:10:00\t7\r\n\r\n2024-03-31 02:11:00\tNA",
    "400E_PH2": f"{HEADER}2024-03-31 02:10:02.5\t7.25\r\n",
    "batch_info.csv": "StartDate\tEndDate\tBatchID\r\n"
    "2024-03-31 01:00:00\t2024-04-01 03:01:01\t007\r\n"
    "2024-04-01 03:01:01\t2024-04-01 04:00:00\t\r\n",
    "batch_phase.csv": "StartDate\tEndDate\tBatchPhase\r\n"
    "2024-03-31 02:00:00\t2024-04-01 03:01:01\tcultivation\r\n",
    "notes.txt": "handover",
}


def write_delivery(
    directory: Path, files: dict[str, str], mtime_offset: int = 0
) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for mtime, (name, text) in enumerate(
        files.items(), start=1_700_000_000 + mtime_offset
    ):
        (directory / name).write_bytes(text.encode())
        os.utime(directory / name, (mtime, mtime))
    return str(directory)
