"""The library and its tests stand alone: no imports of the entry module or check scripts."""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent


def test_library_and_tests_do_not_import_entry_or_checks():
    for folder in ("stagegate", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            if path.resolve() == Path(__file__).resolve():
                continue
            text = path.read_text(encoding="utf-8")
            for needle in ("import __spark_entry__", "from __spark_entry__", "import _checks", "from _checks"):
                assert needle not in text, f"{path}: {needle}"


def test_library_names_no_data_folder():
    for path in (ROOT / "stagegate").rglob("*.py"):
        assert "/root/testdata" not in path.read_text(encoding="utf-8"), path
