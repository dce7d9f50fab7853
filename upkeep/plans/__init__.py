"""Jobs: each takes (spark, data_dir) plus parameters and returns a lazy DataFrame."""
