"""Reading inputs and writing snapshots, stores and the published table."""
