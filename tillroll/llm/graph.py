"""Connected components whose rounds are kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.graph import connected_components
from tillroll.llm.storage import keep


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected to, for every node of an edge (columns a and b)."""
    return connected_components(edges, lambda frame: keep(frame, "components"))
