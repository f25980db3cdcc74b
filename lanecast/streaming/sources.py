"""Helpers for file stream sources."""

from __future__ import annotations

import glob
import os


def folder(source: str) -> str:
    """A path a file stream can watch for ``source``.

    A folder is watched as it is. A single file becomes a pattern that matches
    exactly that file, because a file stream watches folders and patterns.
    """
    if os.path.isdir(source):
        return source
    head, name = os.path.split(source.rstrip("/"))
    return os.path.join(head, glob.escape(name[:-1]) + "[" + name[-1] + "]")
