"""DataFrame-to-DataFrame operators, from generic building blocks to the marts."""
