"""Film-export analytics on Spark: load, clean, audit and test hypotheses."""
