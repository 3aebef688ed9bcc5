"""Making this package importable in Spark's Python workers.

A session started from a checkout or an unpacked folder has the package on its
own import path only.  ``with_package`` sends it along once per application,
as ``--py-files`` would.
"""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).resolve().parent.parent
_sent: set[str] = set()


def with_package(df: DataFrame) -> DataFrame:
    """``df`` itself, once its session's workers can import the package."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _sent:
        archive = Path(tempfile.mkdtemp(prefix="py-files-"), _PACKAGE.name)
        context.addPyFile(shutil.make_archive(str(archive), "zip", _PACKAGE.parent, _PACKAGE.name))
        _sent.add(context.applicationId)
    return df
