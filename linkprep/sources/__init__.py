"""Table schemas, readers, writers and the stage store."""

from linkprep.sources.tables import SCHEMAS, read_table
from linkprep.sources.store import Stages, storage_root

__all__ = ["SCHEMAS", "read_table", "Stages", "storage_root"]
