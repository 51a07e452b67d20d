"""Writers: static and dynamic partition writes, saved tables, delimited tables,
dataset copies and JDBC tables."""
from tierline.sinks.partitions import write_dynamic, write_partition

__all__ = [ "write_dynamic", "write_partition"]
