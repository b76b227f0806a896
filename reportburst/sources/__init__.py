"""Table schemas, namespaced reads, validated loads and versioned writes."""
