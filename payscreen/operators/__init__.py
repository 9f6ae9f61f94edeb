"""DataFrame operators of the screening workload."""
