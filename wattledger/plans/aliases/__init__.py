"""Resolution rules for deployment aliases, and tools for maintaining those rules."""
