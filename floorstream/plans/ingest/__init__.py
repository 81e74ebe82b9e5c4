"""Jobs that parse messages and files into typed frames."""
