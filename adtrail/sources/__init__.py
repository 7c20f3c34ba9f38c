"""Reading and writing feeds and warehouse tables."""
