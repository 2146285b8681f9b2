"""Exclude documents by id, without shuffling their texts when the ids can be broadcast."""

from pyspark.sql import DataFrame

from shelfwise.scaling import broadcast_if_small, materialize_as_table


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, using a null-safe anti join.

    The ids are broadcast if their measured size is small enough; otherwise a shuffle join is used.
    """
    excluded_ids = broadcast_if_small(
        materialize_as_table(ids.select("doc_id").distinct())
    )
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )
