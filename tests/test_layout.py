"""Static checks on the library's sources: what it imports and what it may do to files."""

from __future__ import annotations

import ast
import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent
LIBRARY = sorted((ROOT / "incident_analytics").rglob("*.py"))
TESTS = sorted((ROOT / "tests").rglob("*.py"))


def _imports(path: pathlib.Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_library_never_replaces_or_deletes_files():
    forbidden = re.compile(r"mode\(\s*[\"']overwrite|\.overwrite\(\)|rmtree|os\.remove|"
                           r"os\.unlink|\.delete\(")
    for path in LIBRARY:
        assert not forbidden.search(path.read_text()), path


def test_library_names_no_data_folder():
    for path in LIBRARY:
        assert "/root/" not in path.read_text(), path
