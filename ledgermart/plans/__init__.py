"""Jobs that span layers: full rebuilds, incremental loads, reprocessing and record traces."""
