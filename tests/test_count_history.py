"""Count-table history against a sequential application of the recorded batches."""

import pyarrow.parquet as pq
import pytest
from regstream.plans import count_history


def _apply_in_order(stored, batches):
    """Apply each batch in batch_id order to a list of [country, count] rows; return table, changes, rejected."""
    table = [[r["country"], r["count_by_country"]] for r in stored]
    changes = [(c, n, "insert", 0, None) for c, n in table]
    by_batch = {}
    for r in batches:
        by_batch.setdefault(r["batch_id"], set()).add((r["country"], r["count_by_country"]))
    rejected, version, versions = {}, 0, {0: [tuple(x) for x in table]}
    for batch_id in sorted(by_batch):
        rows = by_batch[batch_id]
        countries = [c for c, _ in rows]
        dup = {c for c in countries if countries.count(c) > 1}
        if dup:
            rejected[batch_id] = (len(rows), len(dup))
            continue
        version += 1
        for country, new in sorted(rows, key=lambda x: (x[0] is None, x[0] or "")):
            matches = [row for row in table if row[0] == country]
            if not matches:
                table.append([country, new])
                changes.append((country, new, "insert", version, batch_id))
            for row in matches:
                changes.append((country, row[1], "update_preimage", version, batch_id))
                changes.append((country, new, "update_postimage", version, batch_id))
                row[1] = new
        versions[version] = [tuple(x) for x in table]
    return table, changes, rejected, versions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    base = f"{data_dir}/{request.param}"
    stored = pq.read_table(f"{base}/stored_counts.parquet").to_pylist()
    batches = pq.read_table(f"{base}/count_batches.parquet").to_pylist()
    return base, _apply_in_order(stored, batches)


def _bag(rows):
    return sorted(rows, key=repr)


def test_final_table(spark, case):
    base, (table, _, _, _) = case
    got = [(r["country"], r["count_by_country"]) for r in count_history.counts_batches_upserted(spark, base).collect()]
    assert _bag(got) == _bag([tuple(x) for x in table])


def test_changes(spark, case):
    base, (_, changes, _, _) = case
    got = [tuple(r) for r in count_history.count_batch_changes(spark, base).collect()]
    assert _bag(got) == _bag(changes)


def test_rejections(spark, case):
    base, (_, _, rejected, _) = case
    got = {r["batch_id"]: (r["n_rows"], r["n_conflicting_countries"]) for r in count_history.count_batch_rejections(spark, base).collect()}
    assert got == rejected


def test_replica_equals_table(spark, case):
    base, (table, _, _, _) = case
    got = [(r["country"], r["count_by_country"]) for r in count_history.counts_replica_from_changes(spark, base).collect()]
    assert _bag(got) == _bag([tuple(x) for x in table])


@pytest.mark.parametrize("v", [0, 1, 7, 100, 10_000])
def test_table_at_version(spark, case, v):
    base, (_, _, _, versions) = case
    last = max(versions)
    got = [(r["country"], r["count_by_country"]) for r in count_history.counts_at_version(spark, base, v).collect()]
    assert _bag(got) == _bag(versions[min(v, last)])
