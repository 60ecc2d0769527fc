"""The warehouse as one lazy plan: raw tables in, clean tables, star schema and marts out.

Most properties only build a plan; trailing sales and stored models write tables that
later steps share. Each property returns a DataFrame whose plan Catalyst
optimises as a whole, pruning columns and pushing filters into the raw scans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.operators import marts, model
from tackroom.operators.clean import Cleaned, clean
from tackroom.sources.entities import ENTITIES
from tackroom.sources.exports import read_raw_tables, validate_bundle
from tackroom.sources.lake import materialize, table_path, write_layer

# The dimension and facts every mart and check is built from.
BASE_MODELS = ("dim_product", "fct_orders", "fct_inventory_snapshot")

MODELS = (
    "dim_product",
    "dim_channel",
    "dim_date",
    "fct_orders",
    "fct_inventory_snapshot",
    "mart_sku_velocity",
    "mart_channel_performance",
)


class Warehouse:
    """Lazy clean layer, star schema and marts over four raw entities.

    raw: entity name ('products', 'orders', 'order_items', 'inventory_snapshots')
    to its raw DataFrame of text columns plus lineage.
    """

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS):
        validate_bundle(raw)
        self.spark = spark
        self.raw = dict(raw)
        self.settings = settings

    @classmethod
    def from_raw_layer(cls, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS) -> "Warehouse":
        return cls(spark, read_raw_tables(spark, root), settings)

    @classmethod
    def from_clean_tables(
        cls, spark: SparkSession, tables: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
    ) -> "Warehouse":
        """A warehouse whose clean layer is given (for example read back from storage)."""
        wh = cls.__new__(cls)
        wh.spark, wh.raw, wh.settings = spark, {}, settings
        wh._clean_override = dict(tables)
        return wh

    # Clean layer
    @cached_property
    def cleaned(self) -> dict[str, Cleaned]:
        return {e: clean(self.raw[e], e) for e in ENTITIES}

    def clean(self, entity: str) -> DataFrame:
        override = getattr(self, "_clean_override", None)
        if override is not None:
            return override[entity]
        return self.cleaned[entity].rows

    @property
    def clean_products(self) -> DataFrame:
        return self.clean("products")

    @property
    def clean_orders(self) -> DataFrame:
        return self.clean("orders")

    @property
    def clean_order_items(self) -> DataFrame:
        return self.clean("order_items")

    @property
    def clean_inventory(self) -> DataFrame:
        return self.clean("inventory_snapshots")

    # Star schema
    def _stored(self, name: str) -> DataFrame | None:
        return getattr(self, "_model_override", {}).get(name)

    @property
    def dim_product(self) -> DataFrame:
        stored = self._stored("dim_product")
        return stored if stored is not None else model.dim_product(self.clean_products)

    @property
    def dim_channel(self) -> DataFrame:
        return model.dim_channel(self.spark, self.settings)

    @property
    def dim_date(self) -> DataFrame:
        return model.dim_date(self.clean_orders)

    @property
    def fct_orders(self) -> DataFrame:
        stored = self._stored("fct_orders")
        if stored is not None:
            return stored
        if "_fct_orders" not in self.__dict__:
            self._fct_orders = model.fct_orders(self.clean_order_items, self.clean_orders, self.dim_product, self.settings)
        return self._fct_orders

    @property
    def fct_inventory_snapshot(self) -> DataFrame:
        stored = self._stored("fct_inventory_snapshot")
        if stored is not None:
            return stored
        return model.fct_inventory_snapshot(self.clean_inventory, self.dim_product)

    # Marts
    @property
    def trailing_sales(self) -> DataFrame:
        return marts.trailing_sales(self.fct_orders, self.settings)

    @property
    def latest_inventory(self) -> DataFrame:
        return marts.latest_inventory(self.fct_inventory_snapshot)

    @property
    def mart_sku_velocity(self) -> DataFrame:
        return marts.mart_sku_velocity(self.dim_product, self.trailing_sales, self.latest_inventory, self.settings)

    @property
    def mart_channel_performance(self) -> DataFrame:
        return marts.mart_channel_performance(self.fct_orders)

    def model(self, name: str) -> DataFrame:
        if name not in MODELS:
            raise KeyError(name)
        return getattr(self, name)

    def with_stored(self, names: tuple[str, ...]) -> "Warehouse":
        """A warehouse over the same inputs whose named base models are written once.

        Models are stored in the order given, each built on those stored before it,
        so every clean table is computed a single time. Marts built afterwards read
        the stored models.
        """
        return self._with_each(names, materialize)

    def _with_each(self, names: tuple[str, ...], store: Callable[[DataFrame, str], DataFrame]) -> "Warehouse":
        """`with_stored` with a function that writes a named model and reads it back."""
        stored = Warehouse.__new__(Warehouse)
        stored.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("_model_override", "_fct_orders")})
        stored._model_override = dict(getattr(self, "_model_override", {}))
        for name in names:
            if name not in BASE_MODELS:
                raise ValueError(f"{name} is not a base model")
            stored._model_override[name] = store(stored.model(name), name)
        return stored

    def materialized(self, names: tuple[str, ...] = MODELS) -> dict[str, DataFrame]:
        """The named models, each computed and written once.

        Checks and reports that read a model many times then only reread files. The channel
        dimension is a handful of literal rows and needs no storing.
        """
        built = self.with_stored(BASE_MODELS)
        as_is = (*BASE_MODELS, "dim_channel")
        return {name: built.model(name) if name in as_is else materialize(built.model(name), name) for name in names}


def write_models(built: Warehouse, root: str) -> dict[str, str]:
    """Write every model under `root` and return their locations.

    The base models come first and the others are built from what was written, so no fact is
    computed twice.
    """
    locations = {name: table_path(root, name) for name in MODELS}
    built = built._with_each(BASE_MODELS, lambda df, name: built.spark.read.parquet(write_layer(df, root, name)))
    for name in MODELS:
        if name not in BASE_MODELS:
            write_layer(built.model(name), root, name)
    return locations
