"""Jobs that write tables: the layered warehouse build and its parts,
incremental month reloads, merges of new deliveries and consistency checks."""
