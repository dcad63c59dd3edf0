"""Sales analytics on Spark for goods sold through distributors.

From a table of sale lines and a dimension of distributors the library
answers three business questions and a family of related ones:

* in which month each customer first bought, and from which distributor;
* on how many days of each month each distributor sold, and did not sell;
* who each distributor's top sellers are per month, quarter and year.

Everything is expressed with the DataFrame API so that Catalyst plans it and
Tungsten runs it: reports are functions from DataFrames to DataFrames
(``distrilytics.operators``), named queries read whole tables from a folder
(``distrilytics.plans``), loaders and writers live in ``distrilytics.sources``
and continuous versions of the reports in ``distrilytics.streaming``.
"""

__version__ = "0.1.0"
