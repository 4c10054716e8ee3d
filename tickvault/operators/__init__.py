"""DataFrame -> DataFrame operators over topics, provider answers and history."""
