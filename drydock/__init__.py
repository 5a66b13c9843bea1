"""drydock: star-schema warehouse loading on Spark DataFrames.

The package extracts voyages from an operational database and from flat
files, cleans and converts their values, matches or mints dimension members
with reproducible surrogate keys, appends facts incrementally, applies keyed
enrichments, checks key integrity and forecasts growth.  Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.

Layout:

* ``drydock.schema``     declared table schemas and type conformance
* ``drydock.sources``    readers and writers (Parquet, delimited text, JDBC)
                         and the versioned warehouse store
* ``drydock.functions``  column expressions: parsing, measures, text, imputation
* ``drydock.operators``  generic DataFrame operators: ordering, dimensions,
                         facts, integrity checks
* ``drydock.plans``      the voyage warehouse jobs and reports built from them
* ``drydock.streaming``  the same loads driven by Structured Streaming
"""

__version__ = "0.1.0"
