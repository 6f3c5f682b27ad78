"""Report logic, implemented as DataFrame transformations.

Operators are independent of sources and stored tables, never read the system clock and never modify
the session configuration. Most are lazy. The few that reuse an intermediate result or need its size
materialize it in the cluster's checkpoint directory.
"""
