SELECT label, amount FROM ${pooled_labels}
