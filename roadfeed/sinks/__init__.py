"""Object exports, warehouse loads and keyed-table merges."""
