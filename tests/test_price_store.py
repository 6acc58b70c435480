"""Test that the price store's initial load and upserts minimise data movement."""

from barwise.plans import ingest
from barwise.schemas import BAR_COLUMNS
from barwise.sources.tables import KeyedTable, Table
from tests.awkward import write_tables
from tests.support import make_bar_rows, day, make_df


def test_initial_load_shuffles_once_and_upsert_reads_only_nearby_bars(
    spark, tmp_path, monkeypatch, capsys
):
    def capture_plan_and_write(table, df, column):
        df.explain()
        plans.append(capsys.readouterr().out)
        return Table.write_folder(table, df, column)

    plans = []
    bars = make_bar_rows({ticker: range(1, 61) for ticker in ("A", "B", "^IDX")})
    monkeypatch.setattr(KeyedTable, "write_folder", capture_plan_and_write)
    data_dir = write_tables(tmp_path / "data", {"price_bars": bars + bars[100:] * 3})
    merged = ingest.upsert_price_store(spark, data_dir, output_dir=str(tmp_path))
    assert plans[0].count("Exchange") == 1
    assert sorted(merged.select(*BAR_COLUMNS).collect()) == sorted(bars)

    changed_keys = make_df(spark, [("B", day(5))], "ticker STRING, date DATE")
    nearby_bars = ingest.price_store(spark, f"{tmp_path}/price_store").read_around(
        changed_keys
    )
    january_keys = [("B", day(n)) for n in range(1, 32)]
    assert sorted(nearby_bars.select(changed_keys.columns).collect()) == january_keys
