"""Reading source tables, versioned tables and collections, batched export, checkpoint folders."""
