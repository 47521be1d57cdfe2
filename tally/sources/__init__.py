"""Table schemas, readers and the layered store that loads write into."""
