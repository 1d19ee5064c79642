"""Streaming sink that deduplicates rows across micro-batches."""

from pyspark.sql import DataFrame

from visitmart.operators.changes import prefilter_by_keys, find_new_keys
from visitmart.session import cached
from visitmart.sources.versions import LogTable


def write_new_rows(table: LogTable, df: DataFrame, batch_id: int) -> DataFrame:
    """Write the distinct rows not seen in any earlier batch, and read them back.

    Existing rows are pruned on the table's partition and sort columns before being compared with the batch.
    """
    key_columns = table.schema.names
    with cached(df.select(*key_columns)) as batch_df:
        existing_df = table.entries(before=batch_id)
        if batch_id > 0:
            existing_df = prefilter_by_keys(
                existing_df,
                batch_df,
                key_columns,
                [*table.partition_by, *table.sort_by],
            )
        return table.write(find_new_keys(batch_df, existing_df, key_columns), batch_id)
