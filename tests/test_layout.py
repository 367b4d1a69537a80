"""The library stands alone: it imports nothing outside its own package."""

import os
import re
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _python_files(folder):
    for base, _, files in os.walk(os.path.join(ROOT, folder)):
        for f in files:
            if f.endswith(".py"):
                yield os.path.join(base, f)


def test_library_and_tests_do_not_import_entry_or_checks():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    for folder in ("starload", "tests"):
        for path in _python_files(folder):
            with open(path) as f:
                assert not pattern.search(f.read()), path
