"""Raw inputs and published outputs: declared schemas, loaders and writers."""
