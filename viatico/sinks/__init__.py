"""Writers: snapshot-switched tables, document collections and JSON record exports."""
