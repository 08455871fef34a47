"""Appending sales to a warehouse and repairing one, against plain statements of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from autoledger.plans import append, reports
from autoledger.plans.normalize import WarehouseBuild
from autoledger.schema import RAW_SALES, UNKNOWN_COUNTRY, UNNAMED_MODEL, Warehouse

ROWS = "file_id long, line_no int, id int, auto string, gasoline_consumption decimal(5,2), price decimal(9,2), order_date date, person string, phone string, discount decimal(5,2), brand_origin string"


def described(auto: str) -> tuple[str, str, str]:
    """Brand, model and color as the feed's descriptors are read."""
    token, head, fields = auto.split(" ")[0], auto.split(",")[0], auto.split(",")
    parts = head.split(token) if token else [head]
    model = parts[1] if len(parts) > 1 else ""
    return token.split(",")[0], (model or UNNAMED_MODEL).strip(" "), fields[1].strip(" ") if len(fields) > 1 else ""


class Numbered(dict):
    """Ids by natural key: the smallest existing one, or the next above all ids in use."""

    def __init__(self, existing, used):
        super().__init__()
        for key, number in existing:
            self[key] = min(number, self.get(key, number))
        self.top = max([0, *(n for _, n in existing), *(n for n in used if n is not None)])

    def add(self, keys, order) -> None:
        for number, key in enumerate(sorted({k for k in keys if k not in self}, key=order), self.top + 1):
            self[key] = number


def plain_append(wh: dict[str, list], rows: list) -> list[tuple]:
    last = lambda value: (value is None, value or 0)
    text = lambda value: (value is None, (value or "").encode())
    colors = Numbered([(r.name, r.id) for r in wh["colors"]], [r.color_id for r in wh["cars"]])
    brands = Numbered([(r.name, r.id) for r in wh["brands"]], [r.brand_id for r in wh["models"]])
    models = Numbered([((r.name, r.brand_id, r.gasoline_consumption), r.id) for r in wh["models"]], [r.model_id for r in wh["cars"]])
    cars = Numbered([((r.model_id, r.color_id), r.id) for r in wh["cars"]], [r.car_id for r in wh["sales"]])
    customers = Numbered([((r.full_name, r.phone), r.id) for r in wh["customers"]], [r.customer_id for r in wh["sales"]])
    parsed = [(r, *described(r.auto)) for r in rows]
    colors.add([c for *_, c in parsed if c], text)
    brands.add([b for _, b, _, _ in parsed], text)
    model_of = lambda r, b, m: (m, brands[b], r.gasoline_consumption)
    models.add([model_of(r, b, m) for r, b, m, _ in parsed], lambda k: (text(k[0]), k[1], last(k[2])))
    cars.add([(models[model_of(r, b, m)], colors[c]) for r, b, m, c in parsed if c], None)
    customers.add([(r.person, r.phone) for r in rows if r.person is not None], lambda k: (text(k[0]), text(k[1])))
    out = []
    for r, b, m, c in parsed:
        if c and r.person is not None:
            car, customer, discount = cars[models[model_of(r, b, m)], colors[c]], customers[r.person, r.phone], r.discount or Decimal(0)
            base = (r.price * 100 / (100 - discount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            out.append((r.file_id, r.line_no, car, customer, r.order_date, base, discount, r.price, car > cars.top, customer > customers.top))
    return out


def test_an_append_reuses_rows_and_keeps_orphans(spark, tmp_path):
    # A made-up warehouse with a repeated color, and a sale whose customer 9 is missing.
    tables = {
        "countries": spark.createDataFrame([(1, "Japan")], "id long, name string"), "colors": spark.createDataFrame([(3, "red"), (2, "red")], "id long, name string"),
        "brands": spark.createDataFrame([(1, "Kite", None)], "id long, name string, country_id long"),
        "models": spark.createDataFrame([(1, 1, "A1", None)], "id long, brand_id long, name string, gasoline_consumption decimal(5,2)"),
        "customers": spark.createDataFrame([(1, "Ann", None)], "id long, full_name string, phone string"),
        "cars": spark.createDataFrame([(4, 1, 2)], "id long, model_id long, color_id long"),
        "sales": spark.createDataFrame([(7, 4, 9, dt.date(2020, 1, 1), Decimal(5), None, Decimal(5))],
                                       "id long, car_id long, customer_id long, order_date date, base_price decimal(9,2), discount decimal(5,2), final_price decimal(9,2)")}
    day, price = dt.date(2021, 1, 1), Decimal(90)
    rows = [(1, 2, 1, "Kite A1, red", None, price, day, "Ann", None, Decimal(10), "Peru"), (1, 3, 2, "Kite A1, blue", None, price, day, "Bo", "1", None, "Peru"),
            (1, 4, 3, "Kite A1", None, None, None, "Cy", "2", None, "Peru"), (1, 5, 4, "Orbis, red", Decimal(3), None, None, None, None, None, None)]
    target = str(tmp_path / "out")
    base = Warehouse(**tables)
    found = {tuple(r) for r in append.append_sales(spark, base, spark.createDataFrame(rows, ROWS), target).collect()}
    assert found == {(1, 2, 4, 1, day, Decimal(100), Decimal(10), price, False, False), (1, 3, 5, 10, day, price, Decimal(0), price, True, True)}
    after = append.appended(spark, base, target)
    assert {tuple(r) for r in after.brands.collect()} == {(1, "Kite", None), (2, "Orbis", 3)}
    assert {tuple(r) for r in after.countries.collect()} == {(1, "Japan"), (2, "Peru"), (3, UNKNOWN_COUNTRY)}
    assert {r.id for r in after.customers.collect()} == {1, 10, 11}
    wrong = spark.createDataFrame([(2, *rows[0][1:5], Decimal(-5), *rows[0][6:])], ROWS)
    with pytest.raises(Exception, match="not positive"):
        append.append_sales(spark, base, wrong, target)
    assert append.appended(spark, base, target).sales.count() == 3


def test_reports_from_the_feed_refuse_what_the_fact_refuses(spark):
    # Made-up sales: a good one and broken ones, which count only if they have a color.
    good = {"id": 1, "auto": "Kite A1, red", "gasoline_consumption": None, "price": Decimal(90), "order_date": dt.date(2022, 1, 1), "person": "Ann", "phone": None, "discount": None, "brand_origin": "Japan"}
    changes = [{"order_date": None}, {"price": Decimal(-5)}, {"price": None}, {"discount": Decimal(100)}, {"price": Decimal("9999999.99"), "discount": Decimal(50)}]
    feed = lambda *rows: WarehouseBuild(spark.createDataFrame([tuple(r.values()) for r in (good, *rows)], RAW_SALES))
    views = [lambda b: reports.report_brand_year_price(b.report_view(customer_ids=False)), lambda b: reports.report_country_price_range(b.report_view(customer_ids=False)),
             lambda b: reports.customer_namesakes(b.report_view()), lambda b: b.unnumbered_sales]
    dropped = feed(*(good | change | {"auto": "Kite A1"} for change in changes))
    for view in views:
        view(dropped).collect()
    for change in changes:
        refused = feed(good | change)
        for view in views:
            with pytest.raises(Exception, match="a sale has|NUMERIC_VALUE_OUT_OF_RANGE"):
                view(refused).collect()
