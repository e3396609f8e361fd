"""Check that every job is registered in the catalog and therefore available from the CLI."""

import importlib
import inspect
import pkgutil
from pathlib import Path

import pestle
from pestle.catalog import JOBS


def test_catalog_contains_every_job():
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(pestle.__path__, "pestle.")
    ]
    jobs = {
        name
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    assert jobs == set(JOBS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
