"""DataFrame operators. They do not read or write tables; jobs and plans handle that I/O."""
