"""Table loading, topic readers, offset maps and sinks."""
