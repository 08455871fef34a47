"""Build the curated warehouse (one fact, six dimensions) from the raw feed.

The raw table is scanned twice in total, however many dimensions there are:

* once into a *descriptor rollup*, the distinct ``(auto, consumption,
  brand_origin)`` combinations with their row counts. Partial aggregation
  shrinks it on the map side, so the shuffle moves one row per combination
  and task, not one per sale. Countries, colors, brands, models and cars are
  all derived from this small, checkpointed table;
* once for the buyers and the fact, which grow with the data and are joined
  by shuffle (AQE may still turn a join into a broadcast once it has measured
  a side to be small, and splits skewed partitions, such as a fleet buyer's).

Descriptors are parsed once per distinct value, not once per sale. Every table
gets its dense ids from :func:`autoledger.operators.keys.dense_ids`.

Failing rows raise from inside the plan (``raise_error``), so the checks cost
no extra pass: a brand with two countries, a NULL descriptor, a non-positive
consumption, and on a surviving sale a NULL date or price, a price <= 0, a
discount outside 0..100 or equal to 100, or a list price that overflows.
Rows dropped for having no color or no person never raise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.functions import (
    base_price,
    brand_of,
    clean_country,
    color_of,
    discount_applied,
    model_of,
)
from autoledger.operators.keys import dense_ids
from autoledger.operators.staging import written
from autoledger.schema import CURATED, MONEY, TABLES, Warehouse


def _fail(cond, message):
    """A column that raises ``message`` on rows where ``cond`` holds, else NULL."""
    return F.when(cond, F.raise_error(message))


def descriptor_rollup(raw: DataFrame) -> DataFrame:
    """Distinct descriptor, consumption and origin, parsed, with the rows and those that name a person.

    Checkpointed, as every dimension but customers reads it.
    """
    combos = raw.groupBy("auto", "gasoline_consumption", "brand_origin").agg(
        F.count(F.lit(1)).alias("rows"), F.count("person").alias("named_rows")
    )
    return combos.select(
        "auto",
        "gasoline_consumption",
        "brand_origin",
        "rows",
        "named_rows",
        brand_of("auto").alias("brand"),
        model_of("auto").alias("model"),
        color_of("auto").alias("color"),
        clean_country("brand_origin").alias("country"),
    ).checkpoint(eager=True)


def dim_countries(rollup: DataFrame) -> DataFrame:
    names = rollup.select(F.col("country").alias("name")).distinct()
    return dense_ids(names, ["name"]).select(*CURATED["countries"].fieldNames())


def dim_colors(rollup: DataFrame) -> DataFrame:
    names = (
        rollup.where(F.col("auto").isNotNull() & (F.col("color") != ""))
        .select(F.col("color").alias("name"))
        .distinct()
    )
    return dense_ids(names, ["name"]).select(*CURATED["colors"].fieldNames())


def brand_countries(rollup: DataFrame) -> DataFrame:
    """Distinct brand with the number of distinct countries its rows name."""
    pairs = rollup.select("auto", "brand", "country")
    return pairs.groupBy("brand").agg(
        F.count_distinct("country").alias("country_count"),
        F.min("country").alias("country"),
        F.count_if(F.col("auto").isNull()).alias("null_autos"),
    )


def named_brands(rollup: DataFrame, countries: DataFrame) -> DataFrame:
    """Each brand of the feed with the id of its one country; raises on a second country or a missing descriptor."""
    checked = brand_countries(rollup).select(
        F.coalesce(
            _fail(F.col("null_autos") > 0, F.lit("a sale has a NULL car descriptor")),
            _fail(
                F.col("country_count") > 1,
                F.concat(F.lit("brand has two countries: "), F.col("brand")),
            ),
            F.col("brand"),
        ).alias("name"),
        "country",
    )
    linked = checked.join(
        countries.select(F.col("name").alias("country"), F.col("id").alias("country_id")),
        "country",
        "left",
    )
    return linked.select("name", "country_id")


def dim_brands(rollup: DataFrame, countries: DataFrame) -> DataFrame:
    return dense_ids(named_brands(rollup, countries), ["name"]).select(
        *CURATED["brands"].fieldNames()
    )


def described_models(rollup: DataFrame, brands: DataFrame) -> DataFrame:
    """Each brand id, model name and consumption of the feed; raises on a consumption that is not positive."""
    triples = (
        rollup.where(F.col("auto").isNotNull())
        .select(
            "brand",
            F.col("model").alias("name"),
            F.coalesce(
                _fail(
                    F.col("gasoline_consumption") <= 0,
                    F.lit("gasoline consumption must be positive"),
                ),
                F.col("gasoline_consumption"),
            ).alias("gasoline_consumption"),
        )
        .distinct()
    )
    with_brand = triples.join(
        brands.select(F.col("name").alias("brand"), F.col("id").alias("brand_id")), "brand"
    )
    return with_brand.select("brand_id", "name", "gasoline_consumption")


MODELS_ORDER = ("name", "brand_id", "gasoline_consumption")


def dim_models(rollup: DataFrame, brands: DataFrame) -> DataFrame:
    return dense_ids(described_models(rollup, brands), MODELS_ORDER).select(*CURATED["models"].fieldNames())


def car_lookup(
    rollup: DataFrame, brands: DataFrame, models: DataFrame, colors: DataFrame
) -> DataFrame:
    """(auto, consumption) -> (model_id, color_id) for descriptors that have a color."""
    described = (
        rollup.where(F.col("auto").isNotNull() & (F.col("color") != ""))
        .select("auto", "gasoline_consumption", "brand", "model", "color")
        .distinct()
    )
    b = brands.select(F.col("name").alias("brand"), F.col("id").alias("brand_id"))
    m = models.select(
        F.col("id").alias("model_id"),
        F.col("brand_id").alias("m_brand_id"),
        F.col("name").alias("m_name"),
        F.col("gasoline_consumption").alias("m_consumption"),
    )
    c = colors.select(F.col("name").alias("color"), F.col("id").alias("color_id"))
    joined = (
        described.join(b, "brand")
        .join(
            m,
            (F.col("brand_id") == F.col("m_brand_id"))
            & (F.col("model") == F.col("m_name"))
            & F.col("gasoline_consumption").eqNullSafe(F.col("m_consumption")),
        )
        .join(c, "color")
    )
    return joined.select("auto", "gasoline_consumption", "model_id", "color_id")


def dim_cars(lookup: DataFrame) -> DataFrame:
    pairs = lookup.select("model_id", "color_id").distinct()
    return dense_ids(pairs, ["model_id", "color_id"]).select(*CURATED["cars"].fieldNames())


def named_buyers(raw: DataFrame) -> DataFrame:
    """Each buyer name and phone of the feed, as typed."""
    return (
        raw.where(F.col("person").isNotNull())
        .select(F.col("person").alias("full_name"), "phone")
        .distinct()
    )


def dim_customers(raw: DataFrame) -> DataFrame:
    return dense_ids(named_buyers(raw), ["full_name", "phone"]).select(
        *CURATED["customers"].fieldNames()
    )


def descriptor_cars(lookup: DataFrame, cars: DataFrame) -> DataFrame:
    """(auto, consumption) -> car_id for descriptors that have a color; as small as the lookup."""
    ids = cars.select(F.col("id").alias("car_id"), "model_id", "color_id")
    return lookup.join(ids, ["model_id", "color_id"]).select("auto", "gasoline_consumption", "car_id")


def _checked(id_col: str):
    """An id of a sale that raises if the sale breaks a rule of the fact.

    The id comes from the other side of a join and every report reads one, so
    the optimizer can neither drop the checks nor run them on rows that the
    join drops.
    """
    price, disc = F.col("price"), F.col("discount")
    checks = F.coalesce(
        _fail(F.col("order_date").isNull(), F.lit("a sale has no order date")),
        _fail(price.isNull(), F.lit("a sale has no price")),
        _fail(price <= 0, F.lit("a sale has a price that is not positive")),
        _fail(
            (disc < 0) | (disc >= 100),
            F.lit("a sale has a discount outside 0 to 100 or of 100"),
        ),
        # Raises by itself if the list price does not fit.
        _fail(base_price("price", "discount") <= 0, F.lit("a sale has a list price that is not positive")),
    )
    return F.coalesce(checks.cast("long"), F.col(id_col)).alias(id_col)


def priced_sales(raw: DataFrame, described: DataFrame, customers: DataFrame | None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The sales fact without its ids: one checked row per surviving raw row.

    ``described`` gives the car of each descriptor, so the sales are joined
    once for their car. With ``customers`` set to None the result has no
    ``customer_id`` and skips the join on the buyer: every surviving sale
    names exactly one row of the customers dimension (which holds each
    distinct name and phone once), so that join neither drops nor repeats a
    sale. ``keep`` names further columns of ``raw`` to carry along.
    """
    rows = raw.where(F.col("person").isNotNull() & F.col("auto").isNotNull()).select(
        "auto", "gasoline_consumption", "price", "order_date", "person", "phone", "discount", *keep
    )
    car = described.select(F.col("auto").alias("l_auto"), F.col("gasoline_consumption").alias("l_consumption"), "car_id")
    sales = rows.join(
        car,
        (F.col("auto") == F.col("l_auto"))
        & F.col("gasoline_consumption").eqNullSafe(F.col("l_consumption")),
    )
    ids = ["car_id"]
    if customers is not None:
        ids.append("customer_id")
        buyers = customers.select(F.col("id").alias("customer_id"), F.col("full_name").alias("c_name"), F.col("phone").alias("c_phone"))
        sales = sales.join(buyers, (F.col("person") == F.col("c_name")) & F.col("phone").eqNullSafe(F.col("c_phone")))
    return sales.select(
        *keep,
        *[_checked(c) for c in ids],
        # Reports that leave out sales without a date must not leave out the check: it reads the car, so it stays above the join.
        F.coalesce(_fail(F.col("order_date").isNull() & (F.col("car_id") > 0), F.lit("a sale has no order date")), F.col("order_date")).alias("order_date"),
        base_price("price", "discount").alias("base_price"),
        discount_applied("discount").alias("discount"),
        F.col("price").cast(MONEY).alias("final_price"),
    )


SALES_ORDER = ("order_date", "car_id", "customer_id", "final_price", "discount")


def fact_sales(raw: DataFrame, described: DataFrame, customers: DataFrame) -> DataFrame:
    return dense_ids(
        priced_sales(raw, described, customers), SALES_ORDER, salt_ties=True
    ).select(*CURATED["sales"].fieldNames())


class WarehouseBuild:
    """The seven tables built from one raw feed, each built on first use.

    A job that needs only the models does not number the sales; the shared
    descriptor rollup is built once for all of them.
    """

    def __init__(self, raw: DataFrame):
        self.raw = raw

    @cached_property
    def rollup(self) -> DataFrame:
        return descriptor_rollup(self.raw)

    @cached_property
    def countries(self) -> DataFrame:
        return dim_countries(self.rollup)

    @cached_property
    def colors(self) -> DataFrame:
        return dim_colors(self.rollup)

    @cached_property
    def brands(self) -> DataFrame:
        return dim_brands(self.rollup, self.countries)

    @cached_property
    def models(self) -> DataFrame:
        return dim_models(self.rollup, self.brands)

    @cached_property
    def lookup(self) -> DataFrame:
        return written(car_lookup(self.rollup, self.brands, self.models, self.colors))

    @cached_property
    def cars(self) -> DataFrame:
        return dim_cars(self.lookup)

    @cached_property
    def described(self) -> DataFrame:
        return written(descriptor_cars(self.lookup, self.cars))

    @cached_property
    def customers(self) -> DataFrame:
        return dim_customers(self.raw)

    @cached_property
    def sales(self) -> DataFrame:
        return fact_sales(self.raw, self.described, self.customers)

    @cached_property
    def unnumbered_sales(self) -> DataFrame:
        return priced_sales(self.raw, self.described, self.customers)

    @cached_property
    def buyerless_sales(self) -> DataFrame:
        return priced_sales(self.raw, self.described, None)

    def warehouse(self) -> Warehouse:
        return Warehouse(**{name: getattr(self, name) for name in TABLES})

    def report_view(self, customer_ids: bool = True) -> "ReportView":
        """The warehouse for reports that never read a sale's own id; see :class:`ReportView`."""
        return ReportView(self, customer_ids)


class ReportView:
    """The warehouse as a report reads it, each table built on first read.

    Sales keep every column but ``id``, so building them skips the numbering
    pass over the largest table, and a report that reads only the models
    builds only the dimensions the models need. Without ``customer_ids`` the
    sales also lack ``customer_id`` and skip the shuffle of every sale on the
    buyer's name (see :func:`priced_sales`); a report that reads the column
    then fails to resolve it rather than returning something else.
    """

    def __init__(self, build: WarehouseBuild, customer_ids: bool = True):
        self._build = build
        self._customer_ids = customer_ids

    def __getattr__(self, name: str) -> DataFrame:
        if name == "sales":
            b = self._build
            return b.unnumbered_sales if self._customer_ids else b.buyerless_sales
        if name in TABLES:
            return getattr(self._build, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}


def build_warehouse(raw: DataFrame) -> Warehouse:
    """All seven curated tables from a raw feed."""
    return WarehouseBuild(raw).warehouse()
