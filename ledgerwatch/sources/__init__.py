"""Reading the inputs and writing tables and files."""
