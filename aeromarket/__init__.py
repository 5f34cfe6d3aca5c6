"""aeromarket: origin-and-destination airline market analytics on Spark.

The library turns a fact table of passenger volumes by carrier, directed route and
month into airport traffic reports, carrier rankings, route overlap between
competitors, market shares, Herfindahl-Hirschman concentration and
before-and-after merger screens. Every analysis is a function from DataFrames to
a lazy DataFrame built on Spark's own operators, so Catalyst plans it and it runs
unchanged from a laptop to a cluster.

Layout:

* ``sources``   declared table schemas, loading, and the folders jobs write to
* ``functions`` column expressions: reporting periods, exact rounding, HHI algebra
* ``operators`` the analyses, grouped by subject
* ``plans``     end-to-end jobs over a data folder, loaders and published views
* ``streaming`` the same measures kept current over a stream of market lines
"""

__version__ = "0.1.0"
