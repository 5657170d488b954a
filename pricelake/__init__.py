"""pricelake: a Spark-native lakehouse for monthly vehicle price histories.

Raw monthly snapshots (Bronze) are checked against data-quality rules, split
into trusted Silver rows, quarantined rows and removed duplicates, and turned
into a star schema (two dimensions and a price fact).  Market questions such
as exact price distributions, rankings, mix, drill-downs, growth and
compounded inflation are answered on that model, and the raw history can be
profiled.  Everything is expressed with DataFrames and Spark SQL so that
Catalyst plans it and executors share the work.
"""

__version__ = "0.1.0"
