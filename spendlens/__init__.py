"""IT spend, license, hardware and contract analytics on Apache Spark."""

from spendlens.session import start_session
from spendlens.sources.output import Output
from spendlens.sources.tables import Tables, open_tables

__all__ = ["Output", "Tables", "open_tables", "start_session"]
