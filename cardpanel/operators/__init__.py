"""DataFrame -> DataFrame operators of the credit workload."""
