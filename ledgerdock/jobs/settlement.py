"""Apply final statuses to pending transactions, which the insert-only load never updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, xxhash64

from ledgerdock.operators.incremental import KEY
from ledgerdock.operators.keyed import get_arrival_columns, last_per_key
from ledgerdock.operators.lookups import sparse_lookup_join
from ledgerdock.sources.storage import materialize, temporary_folder
from ledgerdock.sources.warehouse import Warehouse

FINAL_STATUSES = ("SETTLED", "DECLINED")


def settle_pending(valid: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update each stored PENDING transaction to the last final status reported for its id in ``valid``.

    Only the status changes, and only parts containing an updated id are rewritten. Returns the changes. They are
    published first to the derived table ``settlements``, named by their content hash, so that a retry
    after a crash neither loses nor duplicates them.
    """
    table = warehouse.transactions
    base = table.latest()
    updates = valid.filter(col("status").isin(*FINAL_STATUSES)).select(
        KEY, "status", *get_arrival_columns(valid)
    )
    detail_columns = [KEY, "account_id", "transaction_date", "amount"]
    pending = (
        table.read_numbered(base.parts)
        .filter("status = 'PENDING'")
        .select(*detail_columns, "part")
    )
    settled = pending.join(last_per_key(updates, KEY), KEY).select(
        *detail_columns, "status", "record_no", "part"
    )
    change_log = warehouse.derived("settlements", settled.drop("part").schema)

    with temporary_folder(table.spark, "settled") as folder:
        settled = materialize(settled, f"{folder}/changes")
        digest = F.sum(xxhash64(KEY, "status").cast("decimal(28)"))
        count, digest, part_indices = settled.agg(
            F.count("*"), digest, collect_set("part")
        ).first()
        changes = change_log.append_once(settled, f"{count} {digest}")

        def update_statuses(df: DataFrame) -> DataFrame:
            final_statuses = settled.selectExpr(KEY, "status AS outcome")
            df = sparse_lookup_join(
                df, final_statuses, KEY, KEY, f"{folder}/outcomes", max_rows=count
            )
            return df.withColumn("status", coalesce("outcome", "status"))

        if count:
            table.publish(
                base,
                table.rewrite(
                    base, [base.parts[index] for index in part_indices], update_statuses
                ),
            )
    return changes
