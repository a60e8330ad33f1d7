"""General-purpose DataFrame operators that stay parallel when keys or groups are skewed."""
