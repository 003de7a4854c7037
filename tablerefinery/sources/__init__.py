"""Readers for the raw tables and for landed workbooks, archives, CSV members and JSON files.

The file readers take a DataFrame with one row per file: its `nome`, its `size_bytes`,
and either its bytes as `content` or its location as `path`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
