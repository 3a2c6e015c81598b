"""tallymart: a Spark reporting mart for cumulative counts reported by place and day."""
