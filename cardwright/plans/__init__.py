"""Composed jobs. Each job reads a folder of catalog tables (``tables_dir``) and returns a DataFrame;
jobs that write snapshots or publish do so under a fresh folder of the cluster's shared directory."""
