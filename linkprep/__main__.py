from linkprep.cli import main

main()
