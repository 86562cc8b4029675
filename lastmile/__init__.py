"""lastmile: parcel-delivery performance analytics on Spark.

Builds a daily delivery mart from shipment, delivery-task and geography
landings, keeps it clean and current (batch refresh, incremental merge,
streaming updates, CSV uploads), and rolls it up into graded KPI reports by
destination city, seller, payment type and day.

Every operator is a function from DataFrames to DataFrames; only the modules
in ``lastmile.sources`` and the jobs in ``lastmile.plans`` touch storage.
"""

from lastmile.schema import GRAIN, MART_COLUMNS, MEASURES, MartParams

__all__ = ["GRAIN", "MART_COLUMNS", "MEASURES", "MartParams"]
