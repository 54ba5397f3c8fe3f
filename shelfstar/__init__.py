"""shelfstar: a Spark-native loader for a retail star schema.

Raw CSV files, JSON documents and REST responses land in typed landing tables,
are staged per entity (products, users, sales), and are merged into a star
schema: two type-1 dimensions (``dim_products``, ``dim_users``) and an
insert-only fact table (``fact_sales``).  Every operator is a function from
DataFrames to a DataFrame; only the modules in ``sources`` and ``sinks`` touch
storage.
"""

__all__ = ["schemas"]
