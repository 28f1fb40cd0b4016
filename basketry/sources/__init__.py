"""Table access, declared schemas, CSV input and output, and the snapshot store."""
