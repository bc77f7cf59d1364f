"""Every module of the library imports without a running Spark session."""

from __future__ import annotations

import importlib
import pkgutil

import reelscope


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(reelscope.__path__, "reelscope.")]
    for name in names:
        importlib.import_module(name)
    assert "reelscope.streaming.reviews" in names
