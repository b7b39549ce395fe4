"""DataFrame -> DataFrame operators: documents, change sets, index maintenance, bulk encoding."""
