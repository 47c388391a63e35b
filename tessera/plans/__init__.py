"""The jobs, each as a function of DataFrames and as a table job of (spark, folder)."""
