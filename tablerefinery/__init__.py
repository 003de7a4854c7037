"""Turn landed workbooks, archives and feeds into clean, audited warehouse tables on Spark."""

__version__ = "0.1.0"
