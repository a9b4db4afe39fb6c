"""Cutting lineage at reuse points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormledger.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint folder.

    Used where one intermediate feeds several passes (a global statistic and
    then the rows compared against it): the upstream plan runs once, and a
    lost executor recovers from the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
