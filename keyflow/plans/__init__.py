"""Jobs and queries over a folder of landed topics, built from the operators."""
